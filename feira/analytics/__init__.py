"""Fact tables and reports on sales and deliveries, for BI tools."""
