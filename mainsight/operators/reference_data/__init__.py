"""Reference data used by the feeds (calendar, points, groups, areas, zones, sectors) and the operators that update it."""
