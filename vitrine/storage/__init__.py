"""Storage layer: warehouse tables and scratch space in the cluster's shared checkpoint folder."""
