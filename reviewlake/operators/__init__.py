"""Distributed operators that Spark does not provide. All of them tolerate key skew."""
