"""ML models: truncated SVD, segmentation, matrix factorization, embeddings and reranking."""
