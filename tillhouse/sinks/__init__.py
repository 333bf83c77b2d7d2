"""Writers: warehouse tables, file exports and external databases."""
