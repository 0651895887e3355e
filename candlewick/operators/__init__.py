"""DataFrame -> DataFrame operators, the same for batch and streaming input where Spark allows."""
