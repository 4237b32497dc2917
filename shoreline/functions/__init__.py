"""Column-level cleaning and parsing rules (see :mod:`shoreline.functions.rules`)."""
