"""DataFrame -> DataFrame building blocks. They work on batch and streaming input."""
