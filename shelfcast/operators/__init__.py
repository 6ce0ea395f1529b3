"""DataFrame operators: demand views, features, models, replenishment, reports."""
