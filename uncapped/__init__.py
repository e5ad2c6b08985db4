"""Estimate unconstrained demand for retail outlets whose sales are limited by supply."""

__version__ = "0.1.0"
