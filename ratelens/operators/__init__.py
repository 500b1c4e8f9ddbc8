"""DataFrame operators: relational steps, ordering, features, models, metrics, clustering."""
