"""Window and grouped computations that stay parallel under key skew."""
