"""End-to-end jobs over raw tables (see :mod:`shoreline.plans.jobs`)."""
