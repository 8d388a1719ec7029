"""Reading the exports and writing files and warehouse tables."""
