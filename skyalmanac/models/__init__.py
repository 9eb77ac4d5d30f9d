"""Models trained on the tables. Each predictive model also reports its error on held-out rows."""
