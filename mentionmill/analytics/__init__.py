"""Analytics on stored mentions: trends, sources, feed health, name similarity and graph analysis."""
