"""Read inputs and write results on the cluster's shared file system."""
