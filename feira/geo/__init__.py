"""Geolocation jobs: build lookup tables from the sampled points and validate seller addresses against them."""
