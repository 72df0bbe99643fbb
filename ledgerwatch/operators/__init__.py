"""DataFrame-to-DataFrame operators: features, scaling, the network, scoring, alerts and reports."""
