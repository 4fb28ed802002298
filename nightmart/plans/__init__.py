"""Multi-step pipelines that write to the warehouse: the nightly run and its refresh jobs."""
