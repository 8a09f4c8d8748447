"""DataFrame operators: preparation, models, scoring, metrics, profiles and comparison."""
