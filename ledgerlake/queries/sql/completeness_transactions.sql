WITH audit_window AS ${open_audit_window}
FROM ${transaction_audit}
