"""Writers for the master table and the auxiliary tables that a load produces."""
