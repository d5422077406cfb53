"""Trip-level load factor, yield and revenue metrics."""
