"""Jobs that combine sources and operators and write their results to the warehouse."""
