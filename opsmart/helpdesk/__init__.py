"""The helpdesk: issue reports, their categories and the employees who handle them."""
