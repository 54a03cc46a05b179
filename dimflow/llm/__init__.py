"""Operations that prepare text, pages and embeddings as training data, each a Spark job."""
