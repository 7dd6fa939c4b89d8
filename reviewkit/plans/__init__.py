"""Jobs: conforming pipelines, loads, reports and model runs."""
