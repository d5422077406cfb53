"""Trip audit and history jobs based on the change feed."""
