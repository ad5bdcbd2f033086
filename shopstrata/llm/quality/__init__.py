"""Quality filtering with heuristic rules, followed by an isolation forest over text statistics."""
