"""Detection models: an isolation forest for payments and a random forest for accounts."""
