FROM {{recon_report}}
