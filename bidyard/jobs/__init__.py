"""Jobs that read inputs, run the plans and models, and publish their outputs under one folder."""
