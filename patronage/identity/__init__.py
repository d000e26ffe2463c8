"""Identity resolution: linking accounts that belong to the same person or household."""
