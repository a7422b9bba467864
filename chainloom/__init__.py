"""chainloom: n-gram (Markov-chain) models and positional token indexes on Spark.

Tokenize plain lines or keyed posts, count forward and reverse n-grams, keep a
vocabulary with usage counters, fold new data into a stored, versioned model in
batches or as a stream, and query the stored chains and the post index. All
work is expressed with DataFrame and Structured Streaming operators.
"""

__version__ = "0.1.0"
