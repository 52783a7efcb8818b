"""Writers: reports, snapshots, partitioned files, versioned tables."""
