"""Models trained on trip data. Training sets are reduced by aggregation rather than sampling, so every trip is used."""
