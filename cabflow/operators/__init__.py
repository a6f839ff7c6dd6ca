"""DataFrame -> DataFrame operators: cleaner, gate, count batching and analytics."""
