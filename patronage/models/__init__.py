"""Machine learning models of customer behaviour. Each model is saved and then reloaded for scoring."""
