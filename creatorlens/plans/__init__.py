"""Multi-step plans: experiments, features and models, the warehouse build and analyses."""
