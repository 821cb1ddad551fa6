"""Graph algorithms over edge tables, written as joins and aggregations."""
