"""Writers: CSV reports and the partitioned trip store."""
