"""Reading the order and review feeds, and storing tables safely."""
