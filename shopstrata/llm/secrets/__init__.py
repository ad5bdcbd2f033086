"""Secret detection using a trigram inverted index. Executors run only built-in Spark functions."""
