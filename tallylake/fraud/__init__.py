"""Analysis of fraud in which a transfer drains an account and the funds are forwarded and cashed out."""
