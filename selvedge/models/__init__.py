"""Predictive models for buyers and planners, and the registry that versions them."""
