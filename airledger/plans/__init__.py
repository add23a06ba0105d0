"""Jobs that load raw inputs into the province, population and readings tables."""
