"""Analysis of member spending and relationships between accounts."""
