"""Writers for catalog tables, message destinations and exports."""
