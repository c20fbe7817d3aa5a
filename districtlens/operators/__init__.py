"""Relational operators the jobs are composed of: null-safe outer merges, stacking,
consecutive ids, reshaping, parent-to-child expansion, kernel density, graph
reachability, spatial lookup and latest-version selection."""
