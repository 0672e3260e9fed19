"""Text corpus preprocessing for language model training.

Nothing else in the library imports this subpackage. In addition to the library's own dependencies,
the tokenization operators require ``tokenizers`` on the executors.
"""
