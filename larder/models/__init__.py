"""Models that impute missing catalog values and classify or cluster products and questions."""
