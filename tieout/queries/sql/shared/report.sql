WITH fills AS {{shared/dated_fills}}, trades AS {{shared/dated_trades}}
FROM {{shared/compared}}
