"""Reading the stored tables and writing results back."""
