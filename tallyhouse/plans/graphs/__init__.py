"""Iterative graph analyses of devices, users, products and pages."""
