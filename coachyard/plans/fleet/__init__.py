"""Fleet utilisation and bus assignment optimisation jobs."""
