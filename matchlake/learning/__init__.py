"""Model fitting. Tasks reduce their matches to fixed-size aggregates, from which the weights are computed."""
