"""Reports on campaigns, audiences and recipients."""
