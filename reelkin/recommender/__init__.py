"""The recommender: watched matrix, TF-IDF model, similarities and scoring."""
