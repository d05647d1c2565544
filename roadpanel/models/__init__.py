"""Feature preprocessing, regression, clustering and evaluation."""
