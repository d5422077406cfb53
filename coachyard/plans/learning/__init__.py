"""Machine learning models for tariffs, demand, refunds and member segmentation."""
