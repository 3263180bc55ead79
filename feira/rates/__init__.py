"""Exchange rates: parse logged API responses, maintain the rate history and convert prices to USD."""
