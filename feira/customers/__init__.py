"""Identity resolution across per-order customer ids, customer contact data and purchase behaviour."""
