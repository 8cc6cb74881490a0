"""DataFrame operators grouped by domain: logs, text, recommend, features, models, graph."""
