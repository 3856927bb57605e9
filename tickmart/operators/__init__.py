"""DataFrame-to-DataFrame operators of the mart: dimension, facts, keys, checks."""
