"""Predictive models and model fitting."""
