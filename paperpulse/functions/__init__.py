"""Native column expressions that need no shuffles, actions or Python UDFs."""
