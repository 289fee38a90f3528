"""Jobs that turn raw text, pages and embeddings into training data for language models."""
