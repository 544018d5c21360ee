"""Social graph analysis: friendships, communities, influence and friend suggestions."""
