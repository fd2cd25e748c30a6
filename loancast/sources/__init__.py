"""Reading loan tables, staging intermediate tables, and writing results."""
