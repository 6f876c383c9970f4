"""Join and ranking utilities that handle data skew from hot keys."""
